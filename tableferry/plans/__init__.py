"""Load planning: rules, rule discovery and validation, load order, and stage plans."""
