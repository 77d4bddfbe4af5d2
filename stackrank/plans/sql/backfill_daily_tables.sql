-- include: sample_chain
SELECT * FROM facts
