"""Column expressions for dates, money, text and keys. All run in the JVM, with no Python UDFs."""
