"""Reading landed inputs, writing warehouse tables and exports."""
