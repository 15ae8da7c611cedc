"""Column expressions for parsing raw text in hiring data. All of them run inside the JVM."""
