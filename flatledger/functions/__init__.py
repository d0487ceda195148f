"""Column expressions and a lightweight Python HTML parser."""
