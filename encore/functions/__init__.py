"""Column expressions shared by loaders, transforms and reports."""
