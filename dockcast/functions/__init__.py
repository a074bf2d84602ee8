"""Column expressions for the planning rules. All use built-in Spark functions and run entirely in the JVM."""
