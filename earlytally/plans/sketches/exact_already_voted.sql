-- uses: electorate
SELECT voter_id, voted FROM electorate
