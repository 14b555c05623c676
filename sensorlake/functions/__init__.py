"""Column-expression builders shared by the operators.

All of them return Spark ``Column`` expressions built from built-in
functions, so they stay inside whole-stage code generation.
"""
