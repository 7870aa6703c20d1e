"""Column expressions. They start no job and stay inside the JVM."""
