"""DataFrame transformations with no dependency on rules, jobs or ledgers."""
