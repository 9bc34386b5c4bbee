"""Table-level plans: silver conformers, gold tables, reports, expectations, rebuilds and merges."""
