-- include: sample_chain
SELECT * FROM sessions
