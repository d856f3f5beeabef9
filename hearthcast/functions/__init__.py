"""Column expressions: state decoding, time handling, labels and reports.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""
