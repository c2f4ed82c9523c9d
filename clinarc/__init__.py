"""clinarc: clinical feeds to Bronze, Silver and Gold tables on Apache Spark.

HL7 v2 messages, C-CDA documents and CSV extracts are landed, conformed across
sources with identity crosswalks, and turned into readmission, follow-up,
adverse-drug-event, immunization-coverage and medication-error marts.  Every
operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
built-ins; the only Python on the executors is the C-CDA XML parse, which runs
once per document inside ``mapInArrow``.
"""

__version__ = "0.1.0"
