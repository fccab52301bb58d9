"""Column helpers: dates, text, categories and formatting, all JVM-side."""
