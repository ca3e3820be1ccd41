"""JVM-native column expressions, independent of the session's ANSI mode and time zone."""
