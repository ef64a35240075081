"""Column expressions shared by the models, checks and reports. All of them run in the JVM."""
