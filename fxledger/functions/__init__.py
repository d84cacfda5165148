"""Column expressions shared by the operators: exact decimal arithmetic,
validity predicates, text parsing rules and id assignment."""
