"""Quality rules judged by document and by host.

Rules measure every document, and one that breaks a rule falls.  Its host decides
borderline cases: the more of its documents break a rule, the less the others may
come near the limit, and a host that fails as a habit loses all its documents.
Failure rates of small hosts say little, so they are shrunk towards the rates of
all hosts by a beta prior fitted to the data.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinarc.llm.tables import stored
from clinarc.llm.text import words

SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
BORDER = 0.2


def rules(symbols_border: Column | float = 0.0, length_border: Column | float = 0.0) -> dict[str, Column]:
    """Rule names and when a document fails them, over the columns of :func:`measure`.

    The borders are shares by which the limits of symbols and word length are tighter.
    """
    return {
        "short": F.col("n_words") < 50,
        "repetitive": 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
        "symbols": 10 * F.col("n_symbols") > F.col("n_words") * (1 - symbols_border),
        "word_length": (F.col("word_chars") < 3 * F.col("n_words") * (1 + length_border))
        | (F.col("word_chars") > 12 * F.col("n_words") * (1 - length_border)),
    }


def text_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, and words in repeated three-word runs."""
    text = text or ""
    found = words(text)
    lines = [x for x in text.encode().split(b"\n") if x.strip()]
    runs = list(zip(found, found[1:], found[2:], strict=False))
    counts = Counter(runs)
    covered, end = 0, 0
    if len(counts) < len(runs):
        for at, run in enumerate(runs):
            if counts[run] > 1:
                covered += at + 3 - max(at, end)
                end = at + 3
    blanks = sum(map(text.count, " \t\n\v\f\r"))
    return len(found), len(text) - blanks, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), covered


def measure(docs: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the measures of every row's whole text; a null text counts as empty."""
    chosen = docs.select(*keys, F.col("text").alias("_text"))
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema if f.name != "_text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_measures(t.as_py()) for t in batch.column("_text")]
            columns = [pa.array([m[k] for m in found], pa.int64()) for k in range(len(MEASURES))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*batch.schema.names[:-1], *MEASURES])

    return chosen.mapInArrow(run, ", ".join([*schema, *(f"{m} long" for m in MEASURES)]))


def host_rates(measured: DataFrame, host_col: str) -> DataFrame:
    """(host, documents, <rule>_rate ...): failure rates with an empirical beta prior.

    The prior of a rule has the mean and the spread of the rates over all hosts,
    each weighted by its documents; when hosts differ no more than chance would
    have it, the prior outweighs any host.  Documents without a host form none.
    """
    checks = rules()
    hosts = stored(
        measured.where(F.col(host_col).isNotNull()).groupBy(F.col(host_col).alias("host")).agg(
            F.count("*").alias("documents"), *(F.count_if(failed).alias(name) for name, failed in checks.items())
        ),
        "host-failures",
    )
    n = F.col("documents")
    totals = hosts.agg(
        F.count("*").alias("hosts"), F.sum(n).alias("n"), F.sum(n * n).alias("nn"), *(F.sum(k).alias(k) for k in checks),
        *(F.sum(F.col(k) * F.col(k) / n).alias(f"{k}_sq") for k in checks),
    ).first()
    rates = []
    for name in checks:
        mean, strength = _prior(totals["hosts"], totals["n"], totals["nn"], totals[name], totals[f"{name}_sq"])
        rates.append(((F.col(name) + mean * strength) / (n + strength)).alias(f"{name}_rate"))
    return hosts.select("host", "documents", *rates)


def _prior(hosts: int, n: int | None, nn: int | None, failed: int | None, squares: float | None) -> tuple[float, float]:
    """Mean and strength (pseudo-documents) of the beta prior, by the method of moments."""
    if not n:
        return 0.0, 1.0
    mean = failed / n
    chance = mean * (1 - mean)
    between = squares - n * mean * mean  # weighted squares of the hosts' distance from the mean
    extra = (between - chance * (hosts - 1)) / max(n - nn / n, 1e-9) if hosts > 1 else 0.0
    if chance <= 0 or extra <= 0:
        return mean, 1e9
    return mean, max(chance / extra - 1, 1.0)


def judge(docs: DataFrame, host_col: str = "source", max_rate: float = 0.5, id_col: str = "doc_id") -> DataFrame:
    """Verdicts of documents by their own text and by their host.

    Returns ``id_col``, the measures, ``base_failed`` (short or repetitive),
    ``host_rejected`` (a rule's shrunken failure rate is above ``max_rate``) and
    ``kept`` (neither, and the document breaks no other rule).  The limits of
    symbols and word length tighten with the host's shrunken rate of that rule, by
    ``BORDER`` at ``max_rate``.  Rows without a host are judged by their text alone.
    """
    measured = stored(measure(docs.select(F.col(id_col), F.col(host_col).alias("_host"), "text"), [id_col, "_host"]), "text-measures")
    rates = host_rates(measured, "_host")
    border = {name: F.least(F.col(f"{name}_rate") / max_rate, F.lit(1.0)) * BORDER for name in ("symbols", "word_length")}
    hosts = rates.select(
        F.col("host").alias("_host"), (F.greatest(*(F.col(f"{name}_rate") for name in rules())) > max_rate).alias("host_rejected"),
        *(share.alias(f"_{name}") for name, share in border.items()),
    )
    checks = rules(*(F.coalesce(f"_{name}", F.lit(0.0)) for name in border))
    judged = measured.join(hosts, "_host", "left").withColumns(
        {
            "base_failed": checks["short"] | checks["repetitive"], "host_rejected": F.coalesce("host_rejected", F.lit(False)),
            "_failed": checks["symbols"] | checks["word_length"],
        }
    )
    kept = ~F.col("base_failed") & ~F.col("_failed") & ~F.col("host_rejected")
    return judged.select(id_col, *MEASURES, "base_failed", kept.alias("kept"), "host_rejected")


def drop_rejected(docs: DataFrame, host_col: str = "source", max_rate: float = 0.5, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rejected documents, all columns kept.

    Rows that share an id go together if one of them is rejected; rows without an
    id stay.
    """
    rejected = judge(docs, host_col, max_rate, id_col).where(~F.col("kept")).select(id_col).distinct()
    return docs.join(rejected, id_col, "left_anti").select(docs.columns)
