"""Readers for the three source systems: landing tables, exports, a database and a paginated API."""
