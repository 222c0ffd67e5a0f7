"""Watching the loan book: intake of new loans, drift of its mix, and default risk of new loans."""
