"""Table-in, table-out operators: current results, scopes, joins and transforms."""
