"""Generation, scoring, fault injection and the two setup pipelines."""
