"""Column expressions shared by the operators. All of them run natively in the JVM."""
