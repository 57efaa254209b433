"""Column builders: text normalisation, code handling and date parsing.

All of them return built-in Spark expressions, so they run inside whole-stage
code generation with no Python worker.
"""
