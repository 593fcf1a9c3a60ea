"""Participant counts. Each row of the participant file is one participant, even if its id is null or duplicated."""
