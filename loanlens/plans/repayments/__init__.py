"""Payments of the tutorial book against its instalment plans: arrears, collections and losses."""
