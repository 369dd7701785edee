"""Column expressions shared by the jobs: time, hashing, text and reports.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""
