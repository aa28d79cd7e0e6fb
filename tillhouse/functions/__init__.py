"""Column expressions shared by the models. All use only built-in, JVM-side functions."""
