"""Data quality: checks that return failing rows, the declarative test suite, and load audits."""
