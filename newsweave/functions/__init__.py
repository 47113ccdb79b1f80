"""Column builders shared by the operators. All are JVM-side expressions."""
