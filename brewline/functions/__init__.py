"""Column expressions shared by the batch and streaming code. All of them run in the JVM."""
