-- The smallest node that each node reaches over links (one, other), which the caller provides.
WITH RECURSIVE arcs AS (
    SELECT one, other FROM links UNION SELECT other, one FROM links
),
labels (node, component) USING KEY (node) AS (
    SELECT DISTINCT one, one FROM arcs
    UNION ALL
    SELECT other, min(changed.component)
    FROM labels AS changed
    JOIN arcs ON one = changed.node
    JOIN recurring.labels AS known ON known.node = other
    WHERE changed.component < known.component
    GROUP BY other
)
SELECT * FROM labels
