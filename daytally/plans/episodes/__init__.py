"""Jobs on reported episodes, where each row is a continuous interval of one activity.

Rows that share an `episode_id` are exact duplicates and are counted once. No job assumes a small number of episodes
per respondent.
"""
