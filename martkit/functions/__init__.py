"""Column expressions used by the jobs. All are built-in Spark expressions, so
they run inside whole-stage code generation without Python in the loop."""
