"""Business logic as DataFrame transformations, with no cursor handling or writes."""
