"""Management reporting: the curated ledger, cost allocation, budgets and income statements."""
