"""Reading and writing loan books: declared schemas, the copy-collapsing books, catalog helpers, generation and faults."""
