"""Planning stages: population, cases, beds, theatres, rooms, emergency, support."""
