"""Reports on the warehouse and its sources. Reports that take a ``View`` can run on either."""
