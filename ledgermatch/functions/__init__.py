"""Column-level rules: cleaning raw ledger cells and formatting report values."""
