"""Time analysis: default trend, institution timing, cohorts, cumulative loss and repayment."""
