"""Column expressions: cleaning, tokens, dates, keys and scores. All of them run inside the JVM."""
