"""Column functions: JSON messages, number cleaning, HTML class text and poll calendars."""
