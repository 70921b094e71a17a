"""Table operators: keyed aggregates, word counts, log profiles and offset bookkeeping."""
