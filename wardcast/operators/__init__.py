"""Generic table operators shared by the planning stages."""
