"""Column-level functions: expressions that return a ``Column`` and stay inside
Spark's generated code (feature transforms, record validation, slugs)."""
