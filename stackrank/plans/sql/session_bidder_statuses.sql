-- include: sample_chain
SELECT * FROM statuses
