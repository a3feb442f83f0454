"""The data work of the site, one module per family of operators."""
