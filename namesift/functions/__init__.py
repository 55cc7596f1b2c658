"""Column expressions for names, entropy, time and addresses. All of them run in the JVM."""
