"""Customer risk: default rates by borrower segment and the collection priority list."""
