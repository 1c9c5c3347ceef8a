"""Reports and exports built from the operators."""
