"""Column-expression building blocks; everything here stays inside the JVM."""
