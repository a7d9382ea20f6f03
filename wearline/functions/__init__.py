"""Column expressions for missing values, risk bands, savings, deterministic sampling and strict JSON parsing."""
