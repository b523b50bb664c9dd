"""What-if analysis and alternatives to date-based allocation of scarce materials."""
