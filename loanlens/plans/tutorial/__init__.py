"""Tutorial-book reports: samples, borrower totals, rankings and monthly series."""
