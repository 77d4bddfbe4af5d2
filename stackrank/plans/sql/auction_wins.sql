-- include: sample_chain
SELECT * FROM pairs
