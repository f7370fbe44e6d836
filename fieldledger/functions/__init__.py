"""Column expressions that implement the business rules for individual values and documents."""
