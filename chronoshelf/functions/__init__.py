"""Column expressions. They run in the JVM unless their docstring says otherwise."""
