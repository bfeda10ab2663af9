"""Column-expression building blocks. Everything here stays inside the JVM."""
