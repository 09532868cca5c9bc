"""Column-expression builders. Everything here compiles to built-in Spark expressions,
so it stays inside whole-stage code generation and needs no Python worker."""
