"""DataFrame operators: fraud, credit, profiling, cleaning and integrity checks."""
