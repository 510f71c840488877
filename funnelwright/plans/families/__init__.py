"""Reports per product family. The family is derived from either the product code or the first-touch theme."""
