"""Plans: shared inputs over a landing zone (:mod:`.feeds`), one function per
published table (:mod:`.queries`) and the batch jobs that write them (:mod:`.jobs`)."""
