"""Column expressions. They run in the JVM and do not depend on the session time zone."""
