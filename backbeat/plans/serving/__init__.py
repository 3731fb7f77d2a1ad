"""Online store materialization and request serving."""
