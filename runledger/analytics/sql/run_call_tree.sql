-- Trace every run up through its callers to the root, and size each call tree.
WITH RECURSIVE parents AS (
    SELECT child.run_id, parent.run_id AS parent_run_id
    FROM (
        SELECT run_id, try_cast(invoked_by AS JSON) -> '$.pipelineRunId' AS caller FROM runs
    ) AS child
    LEFT JOIN runs AS parent ON json_type(caller) = 'VARCHAR' AND parent.run_id = (caller ->> '$')
),
trees AS (
    SELECT run_id, run_id AS root_run_id, 0 AS depth FROM parents WHERE parent_run_id IS NULL
    UNION ALL
    SELECT parents.run_id, root_run_id, depth + 1
    FROM trees JOIN parents ON parent_run_id = trees.run_id
)
SELECT run_id, parent_run_id, root_run_id, depth,
       nullif(count(root_run_id) OVER (PARTITION BY root_run_id), 0) AS tree_runs
FROM parents LEFT JOIN trees USING (run_id)
