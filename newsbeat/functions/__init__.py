"""Column expressions for text, timestamps, JSON and scoring that run entirely in the JVM."""
