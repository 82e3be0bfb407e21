"""Column expressions used inside the plans; all run JVM-side under codegen."""
